FROM user_info
