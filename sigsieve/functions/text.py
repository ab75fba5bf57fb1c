"""Parse the text formats used by training runs: job logs, results files and CSV file lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    when,
)

# Message formats and file names for job logs and results files.
DONE_MESSAGE = "Done, output saved to "
LOG_SUFFIX = ".out"
RESULTS_FILE = "results.txt"
P_VALUE_LINE_FORMAT = "PValue %s KS: %s"
SIGNIFICANCE_LINE_FORMAT = "Cumulative significance  %s: %s"

_WHITESPACE = " \t\r\n"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if there is none."""
    return when(
        text.contains(delimiter), substr(text, instr(text, delimiter) + len(delimiter))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent. Any other text returns null."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def extract_results_path(line: Column) -> Column:
    """Return the results file path for a log line containing `DONE_MESSAGE`, or null for other lines."""
    return concat(
        _trim_whitespace(_substring_after(line, DONE_MESSAGE)), lit("/" + RESULTS_FILE)
    )


def extract_metric_name(line: Column) -> Column:
    """Return the metric reported on a line of a results file: 'p_value', 'significance' or null."""
    return when(line.contains("PValue"), "p_value").when(
        line.contains("significance"), "significance"
    )


def extract_last_word(line: Column) -> Column:
    return substring_index(
        translate(_trim_whitespace(line), _WHITESPACE, " " * len(_WHITESPACE)), " ", -1
    )


def extract_after_colon(line: Column) -> Column:
    return _trim_whitespace(_substring_after(line, ":"))


def extract_signal_mass(line: Column) -> Column:
    """Extract the first mass from the reconstructed signal sample name in `line`."""
    return regexp_extract(line, "Wh_([^_]*+)_", 1)


def split_first_csv_line(csv_text: Column) -> Column:
    """Split the first line of a CSV string into a variable-length array of fields, preserving their quotes."""
    line = regexp_replace(substring_index(csv_text, "\n", 1), r"\r\z", "")
    return regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )


def unquoted(field: Column) -> Column:
    pattern = rf"(?s)\A(?:{_QUOTED_FIELD_PATTERN})?(.*)"
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return concat(unescaped, regexp_extract(field, pattern, 2))
