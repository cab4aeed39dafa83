-- The rows of the feature table before splitting, with the features that need no regression.
-- uses: unfilled_series, clean_radiators, clean_occupancy, clean_window_contacts
WITH present AS (SELECT DISTINCT bron, series, ts FROM unfilled_series)
SELECT room, site, ts, radiatoren_delta_t, personentellers_aantal_personen, ramen_raamopen,
       room IN (SELECT series FROM unfilled_series WHERE bron = 'ventilatie' AND value IS NOT NULL) AS has_ventilation
FROM clean_radiators JOIN clean_occupancy USING (room, ts) JOIN clean_window_contacts USING (room, ts)
JOIN lokalen ON naam = room
WHERE (room, ts) IN (SELECT series, ts FROM present WHERE bron = 'klimaat')
  AND (site, ts) IN (SELECT series, ts FROM present WHERE bron = 'weather')
  AND ((room, ts) IN (SELECT series, ts FROM present WHERE bron = 'ventilatie')
       OR room NOT IN (SELECT series FROM present WHERE bron = 'ventilatie'))
