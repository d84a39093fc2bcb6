SELECT stop_date, stop_time, country_name, driver_gender, driver_age, driver_race, violation_raw, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop, vehicle_number, count(*) AS copies FROM raw_stops GROUP BY ALL HAVING count(*) >= 2
