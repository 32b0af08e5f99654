"""The line jobs with their fields and values given as settings of the run.

=============  ======================================  ==========================================
Job            Settings                                Lines written
=============  ======================================  ==========================================
``project``    ``fields``                              key, tab, the fields
``select``     ``field``, ``value``                    key, tab, the line
``sum``        ``by``, ``measure``                     group, tab, the sum
``avg``        ``by``, ``measure``                     group, tab, the mean
``product``    ``tag``, ``left``, ``right``            left line ``<->`` right line
``join``       ``tag``, ``left``, ``right``, ``on``    left line ``<->`` right line
=============  ======================================  ==========================================

Fields are names of the record layout, values compare as exact text, and rows go to
the left or right side by their ``tag`` field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.plans import line_jobs as lj
from cellar.schemas import ADULT_FIELDS, WINE_FIELDS
from cellar.sources import sinks
from cellar.sources.tables import read_table

LAYOUTS = {"wine": WINE_FIELDS, "adult": ADULT_FIELDS}
SETTINGS = {"project": ["fields"], "select": ["field", "value"], "sum": ["by", "measure"], "avg": ["by", "measure"],
            "product": ["tag", "left", "right"], "join": ["tag", "left", "right", "on"]}
COUNTRY_JOIN = {"tag": "native_country", "left": "Italy", "right": "Ecuador", "on": "education"}


def build_line_job(lines: DataFrame, job: str, records: str, settings: dict) -> DataFrame:
    """The result of a line job over ``rec_key, line`` rows.  A missing or unknown setting
    and a field that the layout lacks fail here, before anything is read or written."""
    if job not in SETTINGS:
        raise ValueError(f"unknown job {job!r}; use one of {', '.join(SETTINGS)}")
    if records not in LAYOUTS:
        raise ValueError(f"unknown record layout {records!r}; use one of {', '.join(LAYOUTS)}")
    given = {name: value for name, value in settings.items() if value is not None}
    if set(given) != set(SETTINGS[job]):
        raise ValueError(f"{job} takes the settings {', '.join(SETTINGS[job])}, not {', '.join(sorted(given)) or 'none'}")
    build = {"project": lj.project_fields, "select": lj.select_field_equals, "sum": lj.sum_by, "avg": lj.avg_by,
             "product": lj.cartesian, "join": lj.text_join_on}[job]
    return build(lines, LAYOUTS[records], *[given[name] for name in SETTINGS[job]])


def write_line_job(result: DataFrame, job: str, settings: dict, out: str) -> None:
    """Write the result of a line job as text; an existing path is refused."""
    if job in ("product", "join"):
        sinks.write_pair_text(result, out)
    elif job in ("sum", "avg"):
        sinks.write_keyed_text(result, out, settings["by"], [c for c in result.columns if c != settings["by"]])
    else:
        sinks.write_keyed_text(result, out, "rec_key", settings["fields"] if job == "project" else ["line"])


def adult_join_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census lines of Italy with those of Ecuador that name the same education."""
    return build_line_job(read_table(spark, data_dir, "adult_lines"), "join", "adult", COUNTRY_JOIN)


ADULT_JOIN_SETTINGS_SQL = """
WITH pieces AS (SELECT rec_key, line, string_split(line, ',') AS s FROM adult_lines WHERE line IS NOT NULL)
SELECT l.rec_key AS left_key, l.line AS left_line, r.rec_key AS right_key, r.line AS right_line, l.s[4] AS join_value
FROM pieces l JOIN pieces r ON l.s[13] = 'Italy' AND r.s[13] = 'Ecuador' AND l.s[4] = r.s[4]"""
