-- Each spec's saved watermark, its instant, and the load mode.
with keyed as (
    select spec_id, full_refresh,
        'crossref_indexed_at:' || substr(sha256(lower(coalesce(query, '') || '|' || from_pub_date || '|' || coalesce(until_pub_date, ''))), 1, 16) as state_key
    from extraction_specs
),
looked as (
    select k.spec_id, k.state_key, case when k.full_refresh then null else s.state_value end as watermark
    from keyed k left join load_state s using (state_key)
),
timed as (
    select *, try_cast(replace(replace(watermark, 'Z', ''), 'T', ' ') as timestamp) as watermark_at from looked
)
select spec_id, state_key, watermark, watermark_at, case when watermark_at is not null then 'incremental' else 'full' end as mode
from timed
