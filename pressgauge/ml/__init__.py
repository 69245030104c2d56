"""Machine learning on events: sentiment classification of their coverage, and clustering of similar events.

Only models and metrics are collected to the driver. Category codes grow with the data, so they stay in a DataFrame.
"""
