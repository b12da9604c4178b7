"""cartwheel: Spark-native analytics for an online shop.

Loads and checks the raw shop tables (customers, products, campaigns, web
sessions, orders, order lines and marketing spend), builds the reporting marts
(order and customer lifecycle segments, the order-line fact and two daily
campaign marts) and the reports and marketing analyses built on them.

Every job is a function from DataFrames to a DataFrame made of Spark's own
operators; the modules under ``plans`` bind them to table locations.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
