"""Named jobs: each takes a Spark session and a table folder and returns a DataFrame.

* :mod:`~floodsense.plans.topic_reports` — alerts and traffic reports over the
  access-log topic as landed.
* :mod:`~floodsense.plans.file_reports` — parsing, alerts and audits over the
  shipped log files.
* :mod:`~floodsense.plans.alert_store` — the stored alert table, analyst
  verdicts and topic bookkeeping.
* :mod:`~floodsense.plans.stream_audit` — what the streaming detector emitted
  or dropped, replayed as batch jobs.

Each module also states its checkable results as DuckDB SQL constants
(``*_SQL``) over the same tables registered as views.
"""
