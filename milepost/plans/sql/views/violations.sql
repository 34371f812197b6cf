SELECT * FROM readings WHERE speed > 75
