"""Fifteen synthetic records, each illustrating one data cleaning rule."""

from datetime import UTC, datetime

from tamiz import Run

RUN = Run("example", datetime(2026, 1, 15, tzinfo=UTC))

EXAMPLE_CSV = """\
fecha,producto,categoria,cantidad,precio_unitario,total,cliente_id,region,vendedor
2024-01-15,Portátil,Equipos,2,2500.00,5000.00,CLI-00001,Costa Norte,Ana
2024-01-15,"  Portátil ",Equipos,-2,2500.00,0,CLI-00001,SIERRA,Luis
25/12/2023,Pantalla,Pantallas,1,799.90,1.00,CLI-00002,costa-sur,Ana
03/04/2024,Ratón,Periféricos,-3,120.50,,CLI-00003,SELVA,Luis
2024-02-10,Teclado,PERIFERICOS,1,300.00,300.00,,Selva,
2024-02-30,Disco,Discos,1,200.00,200.00,CLI-00004,Sierra,Ana
,Disco,Discos,1,200.00,200.00,CLI-00004,Sierra,Ana
2024-02-11,Memoria,Piezas,0,150.00,0,CLI-00005,Sierra,Ana
2024-02-12,Memoria,Piezas,1,-150.00,,CLI-00005,Sierra,Ana
ayer,"   ",Piezas,dos,gratis,,CLI-00006,Sierra,Ana
2024-02-13,,Tintas,1,450.00,450.00,CLI-00007,Valle,Ana
2024-01-15 10:30:00,Portátil,Equipos,2,2500.00,5000.00,CLI-00001,Costa Norte,Ana
2024-03-05,Tarjeta,Discos,1,1.015,,CLI-00008,Puerto,Luis
2024-03-06,Tarjeta,Discos,2.5,100.00,,CLI-00008,Puerto,Luis
2024-03-07,Cámara,N/A,1,90.00,90.00,CLI-00009,,Luis
"""
