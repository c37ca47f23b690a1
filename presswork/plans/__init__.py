"""Jobs over a folder of tables: ``job(spark, folder, **parameters) -> DataFrame``.

``dashboard`` (attendance reports), ``overtime`` (overtime, night shifts and
absence patterns), ``production`` (press times, utilization and idle),
``ingest`` (feed readers, conversions, employee lookups and merge previews)
and ``sync`` (streaming syncs, the HR run, exports and snapshots).
"""
