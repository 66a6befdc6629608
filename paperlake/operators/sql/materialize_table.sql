-- The bronze table read back is raw_works itself.
select * from raw_works
