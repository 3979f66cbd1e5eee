"""Daily boardings per station: publishing, statistics, calendars, plans and forecasts."""
