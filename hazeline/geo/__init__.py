"""Spatial analyses of neighbouring cities, including across country borders and the antimeridian."""

NEIGHBOURHOOD_KM = 25.0
