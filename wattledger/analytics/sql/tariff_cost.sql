SELECT meter_id, usage_date, tariff_id, low_kwh, high_kwh, cost FROM priced_days
