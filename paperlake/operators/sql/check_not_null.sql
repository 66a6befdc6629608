-- Bronze rows with a null in a required column, one row per such column.
select source_record_key, 'doi' as column_name from raw_works where doi is null
union all select source_record_key, 'title' from raw_works where title is null
union all select source_record_key, 'published_date' from raw_works where published_date is null
union all select source_record_key, 'citation_count' from raw_works where citation_count is null
