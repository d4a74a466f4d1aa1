"""The reports (marts) and the queries they are made of, as lazy DataFrame plans."""
