-- All rows of every daily file (whole day range), unchanged.
SELECT * FROM pings WHERE regexp_full_match(data_source, 'gps_[0-9]{8}\.csv')
