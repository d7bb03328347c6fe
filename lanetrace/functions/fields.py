"""Parsers for string fields in track keys, roster pages and saved runs. Invalid input yields null."""

from lanetrace.schema import KEY

# The champion name follows the game and team in the key, and may itself contain underscores.
NAME_IN_KEY = f"substring({KEY}, length(substring_index({KEY}, '_', 2)) + 2)"

_NUMBER = "[0-9]{1,9}"
_RUN_FILE_PATTERN = r"(?s)^([0-9]{1,4})_([0-9]{1,4})_(.+)\.pt\z"

# Weight of one minor version relative to a major version.
MINOR_VERSION_STEP = 0.05


def _extract_group(value: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({value}, r'{pattern}', {group}), '')"


def parse_integer(value: str) -> str:
    """Parse one to nine ASCII digits as an integer."""
    return "int({})".format(_extract_group(value, rf"^({_NUMBER})\z"))


def parse_iso_date(value: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    date_string = _extract_group(value, r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\z")
    return f"try_cast({date_string} AS DATE)"


def month_index(date: str) -> str:
    """Return a sequential month index, for date differences that ignore the day of the month."""
    return f"(year({date}) * 12 + month({date}))"


def parse_version(value: str) -> str:
    """Parse a version string as a number, e.g. ``V13.4`` as 13.2.

    Do not use this as a sort key: minor versions above 19 overlap the next major version.
    """
    major, minor = (
        _extract_group(value, rf"^V({_NUMBER})\.({_NUMBER})\z", group)
        for group in (1, 2)
    )
    return f"(double({major}) + {MINOR_VERSION_STEP}D * double({minor}))"


def icon_file(alias: str) -> str:
    """Return the file name of a champion's icon."""
    return f"concat(lower({alias}), '.png')"


def format_run_name(history: int, horizon: int, model: str) -> str:
    """Return the base name of a run's files, without an extension."""
    return f"{history}_{horizon}_{model}"


def parse_run_fields(file_name: str) -> list[str]:
    """Parse columns ``h``, ``t`` and ``model`` from a weights file name, ``H_T_MODEL.pt``."""
    return [
        f"nullif(int({_extract_group(file_name, _RUN_FILE_PATTERN, 1)}), 0) AS h",
        f"nullif(int({_extract_group(file_name, _RUN_FILE_PATTERN, 2)}), 0) AS t",
        f"{_extract_group(file_name, _RUN_FILE_PATTERN, 3)} AS model",
    ]
