"""Analyses beyond the dashboard: live estimates, routes, journeys, stops and trends."""
