"""Loading rules and views, implemented as DataFrame transformations."""
