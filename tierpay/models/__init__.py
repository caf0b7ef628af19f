"""Forecasting, risk scoring, segmentation and recommendation models built on the fact tables."""
