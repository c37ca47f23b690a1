"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def fresh(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores in front until no column of ``frames`` has it (case ignored)."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def col(name: str) -> Column:
    """The column called exactly ``name``, whatever characters are in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for a NULL one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file (about a megabyte) from ``folder`` or, by default, from ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
