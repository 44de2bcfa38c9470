SELECT * FROM source_logs WHERE source = 'live'
