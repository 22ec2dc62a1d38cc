SELECT * FROM lifetime
