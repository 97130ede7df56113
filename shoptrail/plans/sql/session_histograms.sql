SELECT measure, bucket, session_count FROM histograms WHERE task_id = 1
