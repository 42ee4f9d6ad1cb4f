"""Pieces of DuckDB SQL that the statements beside the queries have in common."""

from hearthlog.schemas import CAREGIVERS, CARELOGS, COUNT, DATE, FLAG, TIME, Feed

_FIELD_PATTERN = r'[ \t]*(?:"(?:[^"]|"")*"[ \t]*|[^,"\r\n]*)'
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN})(?:[ T]({_HOUR_MINUTE_PATTERN})(:[0-5]\d(?:\.\d{{1,6}})?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def utc(time: str) -> str:
    """An instant as its UTC wall-clock time, or such a time as an instant."""
    return f"timezone('UTC', {time})"


def week_of(instant: str) -> str:
    """The instant at which the UTC week of an instant starts."""
    return utc(f"date_trunc('week', {utc(instant)})::TIMESTAMP")


def month_of(instant: str) -> str:
    """The first day of the UTC month of an instant."""
    return f"date_trunc('month', {utc(instant)})::DATE"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """A ratio of whole numbers to one decimal, with halves away from zero."""
    top = f"({numerator})::HUGEINT"
    bottom = f"({denominator})::HUGEINT"
    return f"(sign({top}) * ((20 * abs({top}) + {bottom}) // (2 * {bottom})) / 10)"


def null_if_missing(text: str) -> str:
    """Text, or null if it stands for a missing value."""
    return f"nullif(nullif({text}, ''), 'None')"


def ascii_lower(text: str) -> str:
    """Text with only A to Z in lower case."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def union_all(statements) -> str:
    """The rows of all statements."""
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


def typed_value(name: str, feed: Feed) -> str:
    """A field's text as its declared type, or null."""
    text = f"trim({name}, ' ')"
    kind = feed.fields[name]
    if kind == FLAG:
        return f"CASE {ascii_lower(name)} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind == COUNT:
        number = f"try_cast({text} AS DOUBLE)"
        return f"""CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND {number} = floor({number})
            THEN try_cast({number} AS INTEGER) END"""
    if kind == DATE:
        return f"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}') AND {text} >= '0001'
            THEN try_cast({text} AS DATE) END"""
    if kind == TIME:
        day, clock, seconds, zone = (
            f"coalesce(nullif(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', {group}), ''), '{default}')"
            for group, default in enumerate(["", "00:00", ":00", "Z"], start=1)
        )
        return f"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} >= '0001'
            THEN try_cast({day} || ' ' || {clock} || {seconds} || {zone} AS TIMESTAMPTZ) END"""
    return null_if_missing(name)


def bad_value_conditions(feed: Feed) -> dict[str, str]:
    """Per field that can hold a bad value, the condition under which its text is one."""
    must_parse = {
        name: (
            f"""coalesce(regexp_full_match({name}, ' *{_NUMBER_PATTERN} *')
            AND isfinite(try_cast({name} AS DOUBLE)), false)"""
            if kind == COUNT
            else f"{null_if_missing(name)} IS NOT NULL"
        )
        for name, kind in feed.fields.items()
        if kind in (COUNT, DATE, TIME)
    }
    return {
        n: f"({test} AND {typed_value(n, feed)} IS NULL)"
        for n, test in must_parse.items()
    }


def cast_records(records: str, feed: Feed) -> str:
    """Records of text fields with typed fields and ``is_bad``."""
    fields = ", ".join(f"{typed_value(name, feed)} AS {name}" for name in feed.fields)
    is_bad = " OR ".join(bad_value_conditions(feed).values())
    return f"(SELECT * REPLACE ({fields}), {is_bad} AS is_bad FROM {records})"


def loadable(records: str, feed: Feed) -> str:
    """The typed, keyed records of the exports without a bad value."""
    return f"""(FROM {cast_records(records, feed)} WHERE {feed.key} IS NOT NULL
        QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY export_id))"""


def valid_records(records: str, feed: Feed) -> str:
    """The typed, keyed records that hold no bad value themselves."""
    return f"(FROM {cast_records(records, feed)} WHERE {feed.key} IS NOT NULL AND NOT is_bad)"


def upserted_stage(records: str, feed: Feed, order: str = "arrival_no") -> str:
    """A stage table after typed records have been applied to it."""
    fields = ", ".join(feed.fields)
    return f"""(
        SELECT {fields},
            first(received_at) OVER (PARTITION BY {feed.key} ORDER BY n) AS _ingested_at
        FROM (
            SELECT {fields}, _ingested_at AS received_at, 0 AS n FROM {feed.stage_name}
            UNION ALL
            SELECT {fields}, received_at, row_number() OVER (ORDER BY {order}) FROM {records}
        )
        QUALIFY n = max(n) OVER (PARTITION BY {feed.key}))"""


def split_csv(table: str) -> str:
    """CSV records with their ``cells``, their header's ``names``, and ``is_malformed``."""
    return rf"""(
        SELECT *, coalesce(len(cells) != len(names), true) AS is_malformed
        FROM (
            SELECT *, first(cells) OVER file AS names,
                record_no = first(record_no) OVER file AS is_header
            FROM (
                SELECT *, CASE WHEN regexp_full_match(csv_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
                    CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                    FOR cell IN [
                        trim(padded, ' ' || chr(9))
                        FOR padded IN regexp_extract_all(csv_text || ',', '({_FIELD_PATTERN}),', 1)
                    ]
                ] END AS cells
                FROM {table}
            )
            WINDOW file AS (PARTITION BY export_id ORDER BY record_no)
        ))"""


def csv_fields(table: str, feed: Feed) -> str:
    """The well-formed data records of a CSV table, with their fields as text."""
    fields = ", ".join(
        f"nullif(cells[-list_position(list_reverse(names), '{name}')], '') AS {name}"
        for name in feed.fields
    )
    return f"""(SELECT export_id, record_no, received_at, {fields}
        FROM {split_csv(table)} WHERE NOT is_header AND NOT is_malformed)"""


def loaded_from_csv(table: str, feed: Feed) -> str:
    """A stage table after the sound exports of a CSV table have been applied to it."""
    intact = f"""(FROM {csv_fields(table, feed)}
        WHERE export_id NOT IN (SELECT export_id FROM {split_csv(table)} WHERE is_malformed))"""
    return upserted_stage(loadable(intact, feed), feed, "export_id, record_no")


def replace_stage_tables(statement: str, caregivers: str, carelogs: str) -> str:
    """A statement about the stage tables, asked of two other relations instead."""
    renamed = statement.replace("FROM stage_", "FROM other_").replace(
        "JOIN stage_", "JOIN other_"
    )
    return f"""(WITH other_caregivers AS MATERIALIZED {caregivers},
        other_carelogs AS MATERIALIZED {carelogs} FROM ({renamed}))"""


RAW_TABLES = {"caregiver_feed": CAREGIVERS, "carelog_feed": CARELOGS}
CSV_TABLES = {"caregiver_csv": CAREGIVERS, "carelog_csv": CARELOGS}

UPSERTED_CAREGIVERS = upserted_stage(loadable("caregiver_feed", CAREGIVERS), CAREGIVERS)
UPSERTED_CARELOGS = upserted_stage(loadable("carelog_feed", CARELOGS), CARELOGS)


def after_load(statement: str) -> str:
    """A statement about the stage tables, asked once the raw records have been loaded."""
    return replace_stage_tables(statement, UPSERTED_CAREGIVERS, UPSERTED_CARELOGS)


# Durations are in microseconds.
MINUTE = "60000000::BIGINT"
HOUR = "3600000000"
OVERTIME = f"2400 * {MINUTE}"


def logs_of(carelogs: str) -> str:
    """Visit logs under the model's names, with their durations and what those mean."""
    return f"""(
        SELECT carelog_id, caregiver_id, agency_id, franchisor_id,
            nullif(parent_id, '') AS parent_id, start_datetime AS start_at, end_datetime AS end_at,
            clock_in_actual_datetime AS in_at, clock_out_actual_datetime AS out_at,
            clock_in_method, clock_out_method, status AS status_code, split AS is_split,
            general_comment_char_count AS comment_chars, documentation, _ingested_at,
            epoch_us(out_at) - epoch_us(in_at) AS worked,
            epoch_us(end_at) - epoch_us(start_at) AS planned,
            epoch_us(in_at) - epoch_us(start_at) AS delay,
            (worked >= 5 * {MINUTE}) IS TRUE AS is_completed,
            start_at IS NOT NULL AND coalesce(in_at, out_at) IS NULL AS is_missed,
            (delay > 10 * {MINUTE}) IS TRUE AS is_late,
            (planned != 0 AND 4 * worked < planned) IS TRUE AS is_short,
            2 * is_missed::INT + is_late::INT + is_short::INT AS points
        FROM {carelogs})"""


def weeks_of(carelogs: str) -> str:
    """The ``total`` clocked time per caregiver and week."""
    return f"""(
        SELECT caregiver_id, {week_of("in_at")} AS week_start, sum(worked) AS total
        FROM {logs_of(carelogs)}
        WHERE caregiver_id IS NOT NULL AND worked IS NOT NULL GROUP BY ALL)"""


LOGS = logs_of("stage_carelogs")
VISITS = f"(FROM {LOGS} WHERE caregiver_id IS NOT NULL)"
CLOCKED = f"(FROM {VISITS} WHERE worked IS NOT NULL)"
COMPLETED = f"(FROM {VISITS} WHERE is_completed)"
WEEKS = weeks_of("stage_carelogs")
OVERTIME_WEEKS = f"(FROM {WEEKS} WHERE total > {OVERTIME})"

RELIABILITY = """count(*) AS total_visits, sum(is_completed::INT)::BIGINT AS completed,
    sum(is_missed::INT)::BIGINT AS missed, sum(is_late::INT)::BIGINT AS late_arrivals,
    sum(is_short::INT)::BIGINT AS short_worked, sum(points) / count(*) AS reliability_issue_rate"""

SHIFT_BUCKET = f"""CASE WHEN hour({utc("in_at")}) NOT BETWEEN 6 AND 21 THEN 'night'
    WHEN hour({utc("in_at")}) < 18 THEN 'day' ELSE 'evening' END"""

_SINGLE_SPACED = r"trim(regexp_replace(documentation, '[ \t\r\n]+', ' ', 'g'), ' ')"
NOTES = f"""(SELECT caregiver_id, {ascii_lower(_SINGLE_SPACED)} AS note
    FROM {VISITS} WHERE note != '')"""


def duration_outliers(within: str) -> str:
    """The visits whose length is an outlier among those with the same value of ``within``."""
    return f"""(
        SELECT *, worked / {MINUTE} AS actual_mins, low::DOUBLE / {MINUTE} AS q1,
            high::DOUBLE / {MINUTE} AS q3
        FROM (
            SELECT *, (quantile_cont(worked, 0.1) OVER peers)::DECIMAL(25, 1) AS low,
                (quantile_cont(worked, 0.9) OVER peers)::DECIMAL(25, 1) AS high
            FROM {VISITS} WHERE worked > 0 WINDOW peers AS (PARTITION BY {within})
        )
        WHERE greatest(low - worked, worked - high) > 1.5 * (high - low))"""
