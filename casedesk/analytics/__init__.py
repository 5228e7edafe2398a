"""Historical analytics for service levels, case flow, staffing and customers."""
