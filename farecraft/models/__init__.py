"""Count regression models of hourly demand, with a fixed effect per zone and hour of day."""
