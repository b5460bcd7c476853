-- Check-ins projected to four columns with the zjxx_ prefix.
SELECT rowkey AS zjxx_rowkey, cNumber AS zjxx_cNumber, flightNo AS zjxx_flightNo,
       flightDate AS zjxx_flightDate
FROM checkins
