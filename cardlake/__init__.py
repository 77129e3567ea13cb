"""cardlake: a Spark-native lakehouse for card-payment data.

Raw transaction, card, card-holder, merchant-code and fraud-label feeds land in a
bronze zone.  The library conforms, masks, validates and de-duplicates them into
typed silver tables, joins those into one wide fraud-analytics (gold) table, and
answers spending, fraud, data-quality and behaviour questions over them.  Every
step is a DataFrame or Spark SQL plan so that Catalyst and adaptive execution
choose the physical strategy on any cluster size.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
