"""Layer jobs (Bronze, Silver, Gold, audit) and the policies that drive them."""
