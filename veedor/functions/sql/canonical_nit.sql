-- The canonical form of a published tax number.
[@bare_nit(numeral) FOR numeral IN [@digits($1)]][1]
