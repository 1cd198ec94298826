SELECT reading_id, station_id, date_time, total_count
FROM rentals_train WHERE total_count >= 0
QUALIFY abs(total_count - avg(total_count) OVER ()) <= 3 * stddev_samp(total_count) OVER ()
