SELECT *, '+1' || myphone AS endpoint FROM alert_records WHERE status = 'ok'
