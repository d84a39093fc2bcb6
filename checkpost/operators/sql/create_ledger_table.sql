SELECT stop_date, stop_time, country_name, driver_gender, driver_age, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drug_related_stop, vehicle_number, driver_race FROM police_logs
