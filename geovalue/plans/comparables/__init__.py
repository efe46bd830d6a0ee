"""Geocode sales and find the comparables for each request."""
