-- The most recently started run of the ledger.
with starts as (
    select batch_id, min(event_at) filter (where status = 'running') as started_at from run_events group by batch_id
),
finishes as (
    select batch_id,
        arg_max(status, (epoch_us(event_at), event_id)) as status,
        max(event_at) as completed_at,
        arg_max(fetched_count, (epoch_us(event_at), event_id)) as fetched_count,
        arg_max(inserted_count, (epoch_us(event_at), event_id)) as inserted_count,
        arg_max(updated_count, (epoch_us(event_at), event_id)) as updated_count
    from run_events where status in ('success', 'failed') group by batch_id
)
select s.batch_id, coalesce(f.status, 'running') as status, f.fetched_count, f.inserted_count, f.updated_count, f.completed_at
from starts s left join finishes f using (batch_id)
order by s.started_at desc nulls last, s.batch_id desc limit 1
