-- Each extraction spec's state key.
select spec_id,
    'crossref_indexed_at:' || substr(sha256(lower(coalesce(query, '') || '|' || from_pub_date || '|' || coalesce(until_pub_date, ''))), 1, 16) as state_key
from extraction_specs
