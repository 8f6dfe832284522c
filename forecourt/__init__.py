"""Forecourt: an Apache Spark pipeline that predicts used-car prices from stored advert pages."""

__version__ = "0.1.0"
