"""Mapping from tracker protocol keys to typed event columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from clickweir.functions.sql_text import matches_sql

DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
COUNT_PATTERN = r"\d{1,9}"

# Browser features that web trackers report as `f_<name>`.
BROWSER_FEATURES = ("pdf", "qt", "realp", "wma", "dir", "fla", "java", "gears", "ag")


@dataclass(frozen=True)
class TrackerKey:
    """A tracker key with its validation regex (``form``) and column SQL templates, where ``{}`` is the value."""

    name: str
    columns: Mapping[str, str]
    form: str | None = None
    required: bool = False

    def columns_sql(self, params: str) -> dict[str, str]:
        """Return SQL for the key's typed columns, which are null if the value is missing, empty or malformed."""
        raw = f"{params}.{self.name}"
        value = f"if({self._is_well_formed_sql(raw)}, {raw}, NULL)"
        return {name: template.format(value) for name, template in self.columns.items()}

    def is_invalid_sql(self, params: str) -> str:
        """Check whether the value is malformed, or required but missing."""
        raw = f"{params}.{self.name}"
        is_invalid = f"({self._is_well_formed_sql(raw)}) IS NOT TRUE"
        return is_invalid if self.required else f"if({raw} != '', {is_invalid}, false)"

    def _is_well_formed_sql(self, raw: str) -> str:
        return matches_sql(raw, self.form) if self.form else f"{raw} != ''"


def _text_key(key: str, column: str, required: bool = False) -> TrackerKey:
    return TrackerKey(key, {column: "{}"}, required=required)


def _epoch_millis_key(key: str, column: str) -> TrackerKey:
    return TrackerKey(
        key, {column: "timestamp_millis(try_cast({} AS bigint))"}, r"\d{1,13}"
    )


def _count_key(key: str, column: str) -> TrackerKey:
    return TrackerKey(key, {column: "try_cast({} AS int)"}, COUNT_PATTERN)


def _flag_key(key: str, column: str) -> TrackerKey:
    return TrackerKey(key, {column: "{} = '1'"}, "[01]")


def _size(key: str, prefix: str) -> TrackerKey:
    columns = {
        f"{prefix}_width": "try_cast(substring_index({}, 'x', 1) AS int)",
        f"{prefix}_height": "try_cast(substring_index({}, 'x', -1) AS int)",
    }
    return TrackerKey(key, columns, r"\d{1,5}x\d{1,5}")


_EVENT_TYPE_SQL = "map('se', 'struct', 'ue', 'unstruct', 'pv', 'page_view')[{}]"

# All keys that map to columns, in the event table's column order.
TRACKER_KEYS = (
    TrackerKey("e", {"event": _EVENT_TYPE_SQL}, "se|ue|pv", required=True),
    _text_key("eid", "event_id", required=True),
    _text_key("aid", "app_id"),
    _text_key("p", "platform"),
    _text_key("tna", "tracker_name"),
    _text_key("tv", "tracker_version"),
    _text_key("uid", "user_id"),
    _text_key("duid", "domain_userid"),
    _epoch_millis_key("dtm", "device_created_tstamp"),
    _epoch_millis_key("stm", "device_sent_tstamp"),
    _text_key("tz", "os_timezone"),
    _text_key("lang", "lang"),
    _text_key("se_ca", "se_category"),
    _text_key("se_ac", "se_action"),
    _text_key("se_la", "se_label"),
    _text_key("se_pr", "se_property"),
    TrackerKey("se_va", {"se_value": "try_cast({} AS double)"}, DECIMAL_PATTERN),
    _size("res", "screen"),
    _size("vp", "view"),
    _size("ds", "doc"),
    _text_key("url", "page_url"),
    _text_key("page", "page_title"),
    _text_key("cs", "doc_charset"),
    _count_key("cd", "color_depth"),
    _text_key("fp", "fingerprint"),
    _text_key("sid", "session_id"),
    _count_key("vid", "session_index"),
    _flag_key("cookie", "cookies_enabled"),
    *(_flag_key(f"f_{feature}", f"feature_{feature}") for feature in BROWSER_FEATURES),
)
TRACKER_COLUMNS = tuple(column for key in TRACKER_KEYS for column in key.columns)

# Schema of a raw event. `co` and `ue_pr` hold its contexts and its custom event as JSON strings.
PARAMS_TYPE = f"struct<{', '.join(f'{key.name}: string' for key in TRACKER_KEYS)}, co: string, ue_pr: string>"


def tracker_columns_sql(params: str) -> dict[str, str]:
    """Return SQL for all typed columns derived from a tracker parameter struct, keyed by column name."""
    return {
        name: sql
        for key in TRACKER_KEYS
        for name, sql in key.columns_sql(params).items()
    }


def invalid_keys_sql(params: str) -> str:
    """Build an array of the names of keys that are malformed, or required but missing, with nulls for valid keys."""
    keys_to_validate = [key for key in TRACKER_KEYS if key.form or key.required]
    invalid_names = ", ".join(
        f"if({key.is_invalid_sql(params)}, '{key.name}', NULL)"
        for key in keys_to_validate
    )
    return f"array({invalid_names})"
