-- The meters to score, with what their customers said.
SELECT meter_id, has_charger FROM meters SEMI JOIN readings USING (meter_id)
