"""The listings layers as DataFrame plans: bronze, silver, gold, quality, reports."""
