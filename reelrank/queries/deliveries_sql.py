"""DuckDB reference SQL for `reelrank.queries.deliveries`."""

from reelrank.schema import EXAMPLE_COLUMNS, GENRE_FLAGS, TABLE_SCHEMAS


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif({expr}, '')"
    return f"case when regexp_full_match({expr}, '[+-]?[0-9]+') then try_cast({expr} as {dtype}) end"


def _parse_feed_sql(feed: str, separator: str, num_required: int) -> str:
    """Build SQL that parses a feed into typed rows, with a `reason` for each malformed line.

    The first `num_required` fields must be non-empty.
    """
    columns = list(enumerate(TABLE_SCHEMAS[feed].items(), start=1))
    typed_fields = ", ".join(
        f"{_try_cast_sql(f'f[{i}]', dtype)} as {name}" for i, (name, dtype) in columns
    )
    raw_fields = [(f"f[{i}]", name) for i, (name, _) in columns]
    error_cases = " ".join(
        [
            f"when {expr} = '' then 'missing_{name}'"
            for expr, name in raw_fields[:num_required]
        ]
        + [
            f"when {expr} <> '' and {name} is null then 'invalid_{name}'"
            for expr, name in raw_fields
        ]
    )
    return f"""
    select * exclude (f), case when f is null or f = [''] then 'empty_line'
                               when len(f) <> {len(columns)} then 'wrong_field_count'
                               {error_cases} end as reason
    from (select *, {typed_fields} from (
        select feed, line_id, string_split(regexp_replace(array_to_string(
            [chr(('0x' || pair)::int) for pair in regexp_extract_all(hex(raw_line), '..')],
            ''), '\\r$', ''), {separator}) as f
        from feed_lines where feed = '{feed}'))"""


_PARSED_FEEDS = [
    _parse_feed_sql("ratings", "chr(9)", 2),
    _parse_feed_sql("users", "'|'", 1),
    _parse_feed_sql("movies", "'|'", 1),
]
_ACCEPTED_ROWS_TEMPLATE = (
    "select * exclude (feed, line_id, reason) from ({}) where reason is null"
)

INGEST_RATINGS = _ACCEPTED_ROWS_TEMPLATE.format(_PARSED_FEEDS[0])
INGEST_USERS = _ACCEPTED_ROWS_TEMPLATE.format(_PARSED_FEEDS[1])
INGEST_MOVIES = _ACCEPTED_ROWS_TEMPLATE.format(_PARSED_FEEDS[2])
ACCEPTED_USER_LINES = f"select * from ({_PARSED_FEEDS[1]}) where reason is null"

REJECTED_FEED_LINES = " union all ".join(
    f"select feed, line_id, reason from ({feed_sql}) where reason is not null"
    for feed_sql in _PARSED_FEEDS
)


def _upsert_sql(table: str, feed_sql: str) -> str:
    """Build SQL returning `users` or `movies` after upserting the latest accepted line per id."""
    key, *_ = columns = list(TABLE_SCHEMAS[table])
    select_list = ", ".join(
        f"coalesce({c}, 0) as {c}" if c in GENRE_FLAGS else c for c in columns
    )
    return f"""
    with delivered as (
        select {select_list} from ({feed_sql}) where reason is null
        qualify line_id = max(line_id) over (partition by {key})),
    changed as (from delivered except from {table})
    select '{table}' as table_name,
           if({key} in (select {key} from {table}), 'updated', 'inserted') as change_kind, *
    from changed
    union all
    select '{table}', 'unchanged', * from {table} anti join changed using ({key})"""


APPLY_DELIVERY = f"""
select 'ratings' as table_name, 'unchanged' as change_kind, * from ratings
union all select 'ratings', 'inserted', * from ({INGEST_RATINGS})
union all by name select * from ({_upsert_sql("users", _PARSED_FEEDS[1])})
union all by name
select * exclude ({", ".join(GENRE_FLAGS)}), [{", ".join(GENRE_FLAGS)}] as genre_flags
from ({_upsert_sql("movies", _PARSED_FEEDS[2])})"""

_CSV_LINE_VIEWS = """
files as (
    select split, file_id,
           [l for l in string_split(replace(csv_text, chr(13), ''), chr(10)) if l <> ''] as texts
    from example_files),
lines as (
    select * from (
        select split, file_id, string_split(texts[1], ',') as head,
               string_split(unnest(texts[2:]), ',') as fields
        from files)
    where len(fields) = len(head))"""

_EXAMPLE_FIELDS = ", ".join(
    _try_cast_sql(
        f"fields[list_position(head, '{name.replace('rated_at', 'timestamp')}')]", dtype
    )
    + f" as {name}"
    for name, dtype in EXAMPLE_COLUMNS.items()
)

LOAD_EXAMPLE_SPLITS = (
    f"with {_CSV_LINE_VIEWS} select split, {_EXAMPLE_FIELDS} from lines"
)

TEMPORAL_LEAKAGE_CHECK = f"""
with loaded as ({LOAD_EXAMPLE_SPLITS}),
ends as (
    select *, (select max(rated_at) from loaded where split = earlier_split) as earlier_last,
              (select min(rated_at) from loaded where split = later_split) as later_first
    from (values ('train', 'val'), ('val', 'test')) t(earlier_split, later_split))
select *, leaking_rows = 0 as passed from (
    select *, (select count(*) from loaded
               where split = later_split and rated_at < earlier_last) as leaking_rows
    from ends)"""

_SCHEMA_INFERENCE_VIEWS = f"""{_CSV_LINE_VIEWS},
cells as (
    select *, {_try_cast_sql("v", "bigint")} is not null as is_int,
           regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') as is_float
    from (select split, file_id, unnest(head) as column_name, nullif(unnest(fields), '') as v
          from lines)),
learned as (
    select column_name,
           case when count(v) = 0 then 'string'
                when count(v) = count(*) filter (is_int) then 'int'
                when count(v) = count(*) filter (is_float) then 'float'
                else 'string' end as data_type,
           count(v) = (select count(*) from lines where split = 'train') as is_required,
           case when data_type = 'string' and count(distinct v) between 1 and 100
                then list_sort(list_distinct(list(v))) end as allowed_values
    from cells where split = 'train' group by column_name)"""

INFER_EXAMPLE_SCHEMA = f"with {_SCHEMA_INFERENCE_VIEWS} select * from learned"

VALIDATE_EXAMPLE_FILES = f"""
with {_SCHEMA_INFERENCE_VIEWS},
checked as (select * from cells left join learned using (column_name)),
found as (
    select split, file_id, column_name, 'missing_column' as anomaly, null::varchar as offender
    from lines join learned on is_required and not list_contains(head, column_name)
    union all select split, file_id, column_name, 'new_column', null
    from checked where data_type is null
    union all select split, file_id, column_name, 'missing_value', null
    from checked where is_required and v is null
    union all select split, file_id, column_name, 'wrong_type', v
    from checked where v is not null
        and (data_type = 'int' and not is_int or data_type = 'float' and not is_float)
    union all select split, file_id, column_name, 'out_of_domain', v
    from checked where not list_contains(allowed_values, v))
select split, column_name, anomaly, count(*) as line_count,
       count(distinct file_id) as file_count, min(offender) as sample_value
from found group by all"""

_METRIC_ENTRY_VIEWS = """
objects as (
    select *, case when json_valid(report_json) then report_json end as body from metric_reports),
entries as (
    select *, json_type(body, pointer) as kind,
           case when kind in ('DOUBLE', 'BIGINT', 'UBIGINT')
                then json_extract_string(body, pointer)::double end as metric_value
    from (select *, '/' || replace(replace(metric_key, '~', '~0'), '/', '~1') as pointer
          from (select *, unnest(json_keys(body)) as metric_key from objects)))"""

METRIC_HISTORY = f"""
with {_METRIC_ENTRY_VIEWS}
select report_id, metric_key, model_line, model_version, stage,
       case when json_type(body, '/split') = 'VARCHAR'
            then json_extract_string(body, '/split') end as split,
       regexp_replace(metric_key, '@[0-9]{{1,9}}$', '') as metric,
       try_cast(regexp_extract(metric_key, '@([0-9]{{1,9}})$', 1) as int) as k,
       metric_value
from entries where metric_value is not null or kind = 'NULL'"""

PROMOTE_RANKERS = f"""
with recursive {_METRIC_ENTRY_VIEWS},
offers as materialized (
    select model_line, model_version, n.metric_value as ndcg, r.metric_value as recall,
           row_number() over (partition by model_line order by model_version) as turn
    from metric_reports
    left join (select report_id, metric_value from entries where metric_key = 'ndcg@10') n
        using (report_id)
    left join (select report_id, metric_value from entries where metric_key = 'recall@100') r
        using (report_id)
    where stage = 'end_to_end'),
before_turn as (
    select model_line, turn, null::varchar as baseline_version, null::double as baseline_ndcg
    from offers where turn = 1
    union all
    select model_line, turn + 1, if(wins, model_version, baseline_version),
           if(wins, ndcg, baseline_ndcg)
    from (select *, ndcg >= 0 and recall >= 0 and ndcg > coalesce(baseline_ndcg, -1) as wins
          from before_turn join offers using (model_line, turn)))
select model_line, model_version, ndcg as ndcg_at_10, recall as recall_at_100, baseline_version,
       baseline_ndcg, ndcg - baseline_ndcg as improvement,
       case when ndcg is null or recall is null then 'missing_metric'
            when ndcg < 0 or recall < 0 then 'below_floor'
            when ndcg <= baseline_ndcg then 'not_better' else 'promoted' end as verdict
from offers join before_turn using (model_line, turn)"""
