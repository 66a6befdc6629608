-- One ledger row per load run from its start and finish events.
with starts as (
    select batch_id, min(event_at) as started_at, arg_min(query, event_at) as query, arg_min(incremental_from, event_at) as incremental_from
    from run_events where status = 'running' group by batch_id
),
finishes as (
    select batch_id,
        arg_max(status, (epoch_us(event_at), event_id)) as status,
        max(event_at) as completed_at,
        arg_max(fetched_count, (epoch_us(event_at), event_id)) as fetched_count,
        arg_max(inserted_count, (epoch_us(event_at), event_id)) as inserted_count,
        arg_max(updated_count, (epoch_us(event_at), event_id)) as updated_count,
        arg_max(error_message, (epoch_us(event_at), event_id)) as error_message
    from run_events where status in ('success', 'failed') group by batch_id
),
ids as (select distinct batch_id from run_events)
select ids.batch_id, s.started_at, f.completed_at, coalesce(f.status, 'running') as status, s.query, s.incremental_from,
    f.fetched_count, f.inserted_count, f.updated_count, f.error_message
from ids left join starts s using (batch_id) left join finishes f using (batch_id)
