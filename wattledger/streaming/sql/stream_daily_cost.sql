SELECT meter_id, usage_date, total_kwh, tariff_id, cost FROM own_costs
