"""Readers with declared schemas for the stored layouts, and the price-service source."""
