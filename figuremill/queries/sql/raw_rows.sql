SELECT * FROM raw_extractions
