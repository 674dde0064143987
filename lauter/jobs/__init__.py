"""Jobs that maintain a warehouse. They share state only through its tables."""
