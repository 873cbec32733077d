SELECT * EXCLUDE (loaded_at) FROM raw_extractions WHERE verification <> 'pair'
