SELECT * FROM profiles WHERE is_active90
