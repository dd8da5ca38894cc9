-- Whether a procedure type is competitive.
$1 IN ('Licitación pública', 'Licitación pública Obra Publica',
    'Licitación Pública Acuerdo Marco de Precios', 'Selección Abreviada de Menor Cuantía',
    'Seleccion Abreviada Menor Cuantia Sin Manifestacion Interes',
    'Selección abreviada subasta inversa', 'Concurso de méritos abierto',
    'Concurso de méritos con precalificación', 'Mínima cuantía')
