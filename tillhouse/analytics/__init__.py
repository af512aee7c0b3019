"""Sales, customer and supplier analytics not covered by the marts."""
