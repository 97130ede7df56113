SELECT bucket, session_count FROM histograms WHERE task_id = 1 AND measure = 'step_length'
