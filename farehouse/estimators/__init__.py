"""Models for fare quotes, demand forecasting, zones, anomaly detection and price elasticity.

All follow the same pattern: aggregate trips in Spark to a summary bounded by the number of dates or
grid cells, fit the model to that summary, and apply it using Spark column expressions.
"""
