SELECT * FROM intr_window
