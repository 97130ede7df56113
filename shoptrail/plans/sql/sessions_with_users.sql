SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length
FROM sessions JOIN user_info USING (user_id)
