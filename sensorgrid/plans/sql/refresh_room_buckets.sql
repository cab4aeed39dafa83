-- uses: instant_buckets
SELECT room, ts, value AS delta_t, n_readings, n_instants FROM instant_buckets WHERE measure_name = 'delta_t'
