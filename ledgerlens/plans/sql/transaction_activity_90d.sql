SELECT * FROM tx_window
