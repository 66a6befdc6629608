-- DOIs, as stored, held by more than one bronze row.
select doi, count(*) as duplicate_count from raw_works where doi is not null group by doi having count(*) > 1
