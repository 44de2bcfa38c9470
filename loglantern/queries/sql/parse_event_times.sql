SELECT _id AS doc_id, event_time FROM timed_records WHERE source = 'history'
