"""Models trained on the data stores: lookup table suggestions, scores, forecasts and segments.

Training is distributed, using Spark ML or plain aggregations. Queries come last in each module.
"""
