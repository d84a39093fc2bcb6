SELECT * FROM police_logs ORDER BY stop_date ASC NULLS FIRST, stop_time ASC NULLS FIRST, country_name ASC NULLS FIRST, driver_gender ASC NULLS FIRST, driver_age ASC NULLS FIRST, violation ASC NULLS FIRST, search_conducted ASC NULLS FIRST, search_type ASC NULLS FIRST, stop_outcome ASC NULLS FIRST, is_arrested ASC NULLS FIRST, stop_duration ASC NULLS FIRST, drug_related_stop ASC NULLS FIRST, vehicle_number ASC NULLS FIRST, driver_race ASC NULLS FIRST LIMIT 10
