"""Domain constants and defaults.

These are the values the reports are defined against: the canonical division
names, the press machine spellings, the local clock offset and the plausibility
limit on per-pass durations. Every operator takes them as parameters that
default to the values below, so a deployment with other divisions or presses
passes its own.
"""

from __future__ import annotations

# The 13 canonical division names; a division value is matched against them
# after trimming and lower-casing.
CANONICAL_DIVISIONS = (
    "Accounts",
    "Admin",
    "Admin Accounts",
    "CTP",
    "Data Entry",
    "Fabricator",
    "HR Admin",
    "Personal Accounts",
    "Post Press",
    "Pre Press",
    "Press, Post Press",
    "Proof Dept",
    "Silk Screen",
)

# Machine keys of the three presses the production reports cover.
PRESS_KEYS = ("komori", "ryobi 2", "ryobi 3")

# Machine spellings that differ from their key by more than case and spaces:
# production logs write the Ryobi presses without the space.
MACHINE_KEY_ALIASES = {"ryobi2": "ryobi 2", "ryobi3": "ryobi 3"}

# Offset of the plant's local wall clock from UTC, in seconds (UTC + 05:30).
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60

# Per-pass durations above one year (in seconds) are treated as bad clocks.
ONE_YEAR_SECONDS = 31_536_000

# Clock-in times of day that make a night shift: at or after 20:00, before 02:00.
NIGHT_START_HOUR = 20
NIGHT_END_HOUR = 2

# Shift bounds given to employees inserted by the HR sync.
NEW_EMPLOYEE_SHIFT_BOUND = "00:00:00"

# Weekday names, Monday first, as the reports number them (Monday = 1).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Default divisions and floors of the fixed dashboard reports.
EXCEPTION_DIVISIONS = ("Proof Dept", "CTP")
RANKING_DIVISIONS = ("Post Press", "CTP")
NIGHT_FLOORS = ("Ground Floor", "1st Floor")
