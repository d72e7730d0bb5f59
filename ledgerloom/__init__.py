"""ledgerloom: a Spark-native retail sales warehouse loader.

Raw register exports land as text; ledgerloom types them, sets malformed lines
aside, normalizes the rest into keyed relational tables and publishes a star
schema (four dimensions, a generated calendar and a sales fact) together with
reject tables that say why each row failed.  Everything is expressed as
DataFrame transformations so the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
