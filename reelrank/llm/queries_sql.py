"""DuckDB equivalents of the corpus queries that can be fully expressed in plain SQL."""

BOILERPLATE_LINES = r"""
with split as (
    select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents
), numbered as (
    select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as number from split
), keyed as (
    select *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) as key
    from numbered
), judged as (
    select *, key != '' and count(distinct doc_id) over (partition by key) >= 10 as dropped
    from keyed
)
select
    doc_id,
    count(*) as n_lines,
    count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by number) filter (not dropped), ''))
        as kept_sha256
from judged
group by doc_id
"""

EXACT_COPIES = r"""
select
    doc_id,
    min(doc_id) over (partition by spaced) as keep_id,
    count(*) over (partition by spaced) as group_size,
    row_number() over (partition by spaced order by doc_id nulls last) = 1 as kept,
    sha256(spaced) as text_sha256
from (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as spaced
    from documents
)
"""
