FROM province_leaders
