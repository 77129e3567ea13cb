"""Structured Streaming jobs over landing feeds: silver transactions, fraud labels,
hourly merchant-category spend, card velocity alerts and dark-web card alerts."""
