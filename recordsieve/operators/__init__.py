"""DataFrame operators: rules, routing, reports, profiles and analytics."""
