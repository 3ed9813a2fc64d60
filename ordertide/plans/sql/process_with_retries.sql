WITH RECURSIVE {decoded_orders}, {attempts}
SELECT * FROM attempts
